"""Binary outcome analysis of passenger survival, with predictions for a holdout set."""

LABEL = "survived"
