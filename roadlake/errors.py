"""Exceptions that abort a job."""


class LakeError(Exception):
    """Base class for all exceptions raised explicitly by this library."""


class MissingInputError(LakeError):
    """A required table, file or column is missing."""


class NoRecordsError(LakeError):
    """The input has no valid records, so the existing table was kept rather than emptied."""


class ConvergenceError(LakeError):
    """An iterative fit did not converge within its iteration limit."""


class TransferError(LakeError):
    """Files or documents could not be transferred to their destination."""
