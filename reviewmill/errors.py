"""Exceptions raised by jobs for data-related failures."""


class DataError(ValueError):
    """An input or result violates a constraint that the job depends on."""


class MissingColumnsError(DataError):
    """An input is missing required columns."""


class LeakageError(DataError):
    """Reviews from the evaluation set are present in a training set."""


class ConvergenceError(DataError):
    """The optimizer could not continue and was still far from convergence."""
