"""Score documents for toxicity and filter out toxic ones."""
