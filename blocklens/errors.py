"""Exceptions for expected job failures."""


class JobError(Exception):
    """Base class for errors that abort a job with a self-explanatory message."""


class MissingCellsError(JobError):
    """A table is missing columns that the model requires."""


class IncompleteTableError(JobError):
    """A table is missing, or the job that wrote it did not finish."""


class SettingsMismatchError(JobError):
    """A new partition's settings differ from those used to build the existing partitions."""


class UnsafeTargetError(JobError):
    """Writing to the target could overwrite the source or non-warehouse files."""


class ExportError(JobError):
    """An export failed read-back validation."""
