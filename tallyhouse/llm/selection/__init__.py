"""Document selection: importance resampling and embedding clustering."""
