"""Errors raised by the jobs."""


class DataError(ValueError):
    """The input data is invalid for the job, for example an empty split or a malformed line in strict mode."""


def require(condition: bool, message: str) -> None:
    """Raise ``ValueError`` if ``condition`` is false. Used to validate arguments before any Spark work starts."""
    if not condition:
        raise ValueError(message)
