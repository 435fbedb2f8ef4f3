"""Exceptions for expected job failures, with actionable messages for operators."""


class RiskwatchError(Exception):
    """Base class for all expected job failures."""


class MissingInputError(RiskwatchError, FileNotFoundError):
    """A required table, model or upstream output does not exist."""


class EmptyInputError(RiskwatchError, ValueError):
    """The input exists but contains no usable rows."""


class FeatureError(RiskwatchError, ValueError):
    """A model's features are missing from the data or would cause target leakage."""


class MalformedInputError(RiskwatchError, ValueError):
    """An input file does not match the expected format or schema."""


class RegistryConflictError(RiskwatchError):
    """The source registry and its workspace copy have both changed and have diverged."""
