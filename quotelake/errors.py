"""Exceptions raised by lake jobs."""

from collections.abc import Sequence


class LakeError(Exception):
    """Base class for all lake exceptions."""


class MissingLayerError(LakeError):
    """A job's input layer does not exist or contains no files."""


class UnreadableLayerError(LakeError):
    """An externally written layer is corrupt, or in a format that must be migrated first."""


class ConcurrentWriteError(LakeError):
    """Another writer committed a version of the table while this one was being staged."""


class ColumnError(LakeError):
    """A table is missing required columns, or has column names that differ only in case or surrounding whitespace."""

    def __init__(self, missing: Sequence[str], ambiguous: Sequence[str]) -> None:
        self.missing = list(missing)
        self.clashing = list(ambiguous)
        problems = {"missing columns": self.missing, "ambiguous columns": self.clashing}
        super().__init__(
            "; ".join(
                f"{kind}: {', '.join(names)}"
                for kind, names in problems.items()
                if names
            )
        )


class FatalFileError(LakeError):
    """A Bronze file failed validation during strict ingestion."""

    def __init__(self, source_file: str, reason: str) -> None:
        self.source_file = source_file
        self.reason = reason
        super().__init__(f"{source_file}: {reason}")
