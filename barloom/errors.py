"""Exceptions that callers are expected to handle."""


class BarloomError(Exception):
    """Base class of the errors raised by this package."""


class InputError(BarloomError):
    """An input is missing, empty or lacks required columns."""


class NoProductionModelError(BarloomError):
    """No model version is in the Production stage."""


class TooFewRowsError(BarloomError):
    """There are not enough labelled rows to fit a model."""


class CollectionError(BarloomError):
    """Quotes for at least one required symbol could not be collected."""
