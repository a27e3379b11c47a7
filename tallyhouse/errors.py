"""Exceptions for expected job failures. ``code`` is the error code recorded in the run log."""


class TallyhouseError(Exception):
    code = "ERROR"


class DeliveryError(TallyhouseError):
    """The source files cannot be loaded and must be redelivered by the sender."""


class NoCsvFilesError(DeliveryError, FileNotFoundError):
    code = "NO_CSV_FILES"


class HeaderError(DeliveryError, ValueError):
    code = "BAD_HEADER"


class HiddenFileError(DeliveryError, ValueError):
    code = "HIDDEN_FILE"


class ParameterError(TallyhouseError, ValueError):
    code = "BAD_PARAMETER"


class ReconciliationError(TallyhouseError):
    """Row counts or amount totals do not match between two layers."""

    code = "NOT_RECONCILED"


class ConstraintError(TallyhouseError):
    """A key, not-null, foreign key or length constraint failed. ``rows`` is the violating row count, if known."""

    code = "CONSTRAINT_VIOLATED"

    def __init__(self, message: str, rows: int | None = None):
        super().__init__(message)
        self.rows = rows


class ConcurrentWriteError(TallyhouseError):
    """Another writer committed the same table or batch first."""

    code = "CONCURRENT_WRITE"


class MissingTableError(TallyhouseError, LookupError):
    code = "MISSING_TABLE"
