"""Exceptions that fail a job. Invalid rows never raise; they are counted, reported or quarantined."""


class WardlineError(Exception):
    """Base class for errors raised explicitly by this package."""


class SchemaError(WardlineError):
    """A required table or column is missing, has the wrong type, or cannot be read."""


class ReleaseError(WardlineError):
    """A result failed a validation check required for publishing."""


class ConfigurationError(WardlineError):
    """The session configuration or a configuration table is invalid."""


class ConvergenceError(WardlineError):
    """A model fit failed to converge."""
