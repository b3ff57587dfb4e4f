"""Exceptions with actionable messages for operators."""


class GridGaugeError(Exception):
    """Base class for errors that stop a job. The message explains the cause."""


class SourceError(GridGaugeError):
    """An input is missing or unusable."""


class OutputError(GridGaugeError):
    """Writing to the output path would overwrite unrelated data."""


class SetupError(GridGaugeError):
    """The Spark session is missing a required configuration setting."""


class ReconciliationError(GridGaugeError):
    """A job's output does not reconcile with its input."""
