"""Custom exceptions raised by linkmill jobs."""


class BadInputError(ValueError):
    """Raised when a job in strict mode encounters a corrupt file, record or line."""


class TooManyRowsError(ValueError):
    """Raised when a list expected to be small, such as the suffix rules, exceeds its row limit."""


class UnfinishedSegmentsError(RuntimeError):
    """Raised when a workflow publishes no output because required segments failed."""
