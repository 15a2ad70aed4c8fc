"""Exceptions raised when a job cannot process its input."""


class TallyhouseError(Exception):
    """Base class for this library's exceptions."""


class InputError(TallyhouseError):
    """An input table or one of its columns is missing."""


class ConstraintError(TallyhouseError):
    """A table violates a primary key or not-null constraint."""


class FitError(TallyhouseError):
    """A model cannot be fitted to the data."""


class SingularFitError(FitError):
    """A model term is constant or collinear with the preceding terms."""

    def __init__(self, term: str):
        super().__init__(f"singular fit: the data cannot determine the term '{term}'")
        self.term = term


class ConvergenceError(FitError):
    """An iterative fit has no finite optimum or failed to converge."""
