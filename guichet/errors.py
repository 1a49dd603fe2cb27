"""User-actionable errors. The CLI reports them without a stack trace."""

from collections.abc import Mapping


class JobError(RuntimeError):
    """Base class for job failures. The message describes the cause."""


class SettingsError(JobError):
    """A setting is missing or conflicts with another."""


class MissingInputError(JobError):
    """A job's input does not exist."""


class OutputError(JobError):
    """An output was not written, or its contents do not match the data written."""


class DataLossError(JobError):
    """A consumer's offset is below the earliest offset retained in the log."""

    def __init__(self, lost_offsets: Mapping[int, range]):
        ranges = "; ".join(
            f"partition {partition}: {offsets[0]} to {offsets[-1]}"
            for partition, offsets in sorted(lost_offsets.items())
        )
        super().__init__(f"Unread offsets have aged out of the log ({ranges})")
