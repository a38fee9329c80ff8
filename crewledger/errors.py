"""Custom exceptions raised by jobs."""


class CrewledgerError(Exception):
    """Base class of this library's errors."""


class LoadError(CrewledgerError):
    """An input is missing or cannot be read."""

    def __init__(self, path: str, reason: str):
        super().__init__(f"cannot load {path}: {reason}")
        self.path = path


class OutputError(CrewledgerError):
    """An output directory is unsafe to overwrite or failed post-write validation."""

    def __init__(self, path: str, reason: str):
        super().__init__(f"output {path} failed its check: {reason}")
        self.path = path


class ConfigurationError(CrewledgerError):
    """A required Spark session setting is missing or invalid."""
