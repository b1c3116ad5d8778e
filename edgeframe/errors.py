"""Errors that stop a job before it publishes an incorrect or partial result."""


class EdgeframeError(Exception):
    """Base class for all edgeframe errors."""


class NotConvergedError(EdgeframeError):
    """An iterative computation did not converge within its iteration limit."""


class InvalidInputError(EdgeframeError):
    """The input is malformed and the caller requested a strict load."""


class CheckpointMismatchError(EdgeframeError):
    """The checkpoint was computed from a different input."""


class StrategyMismatchError(EdgeframeError):
    """Two strategies labelled the same graph differently."""
