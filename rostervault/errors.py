"""Exceptions for data quality and integrity failures."""


class LoadError(RuntimeError):
    """A load was aborted to avoid publishing incorrect data."""


class RowCountMismatchError(LoadError):
    """Rows were lost or duplicated between the source and the target table."""


class ConcurrentWriteError(LoadError):
    """A table was modified during a write based on an earlier snapshot of it."""


class ConstraintViolationError(LoadError):
    """Existing or incoming rows violate a declared constraint."""


class InvalidDeliveryError(LoadError):
    """An all-or-nothing delivery has missing, empty or rejected files."""


class RejectLimitExceededError(LoadError):
    """The number of rejected rows exceeded the load's limit."""

    def __init__(self, rejected_rows: int, max_rejects: int):
        super().__init__(
            f"{rejected_rows} rows were rejected, but the limit is {max_rejects}"
        )
        self.rejected_rows = rejected_rows
        self.max_rejects = max_rejects
