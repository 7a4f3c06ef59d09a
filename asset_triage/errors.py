"""Exceptions raised by this library."""


class InputError(ValueError):
    """Raised when the input data or settings cannot produce a meaningful result."""
