"""Exceptions raised when invalid configuration or input stops a run."""


class InvalidSetting(ValueError):
    """The job configuration is invalid, so no run was started."""


class RollbackRefused(ValueError):
    """The run is not the visible one, or there is no good run to go back to. Nothing was changed."""


class InputRejected(ValueError):
    """The data failed validation. Not retryable; ``kind`` is recorded in the run's metrics."""

    kind = "rejected"


class NoSnapshot(InputRejected):
    """No snapshot has been uploaded yet."""

    kind = "no_snapshot"


class MissingFile(InputRejected):
    """An upload is missing one of its three files."""

    kind = "missing_file"


class EmptyInput(InputRejected):
    """The input row count is below the required minimum."""

    kind = "empty_input"


class MissingColumns(InputRejected):
    """A table is missing required columns."""

    kind = "missing_columns"


class EmptyResult(InputRejected):
    """No rows remain after cleaning and joining."""

    kind = "empty_result"


class NotConverged(RuntimeError):
    """An algorithm hit its iteration limit before reaching the requested tolerance."""
