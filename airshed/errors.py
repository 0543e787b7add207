"""Exceptions raised by airshed jobs."""


class AirshedError(Exception):
    """Base class for all airshed exceptions."""


class MissingInputError(AirshedError, FileNotFoundError):
    """A required directory, table or set of sensor files is missing or empty."""


class InvalidRequestError(AirshedError, ValueError):
    """A parameter, path or input schema is invalid for the job."""


class CopyError(AirshedError):
    """A table copy failed or was incomplete."""
