"""Exceptions and error handling for rejected loads."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


class LoadRefused(Exception):
    """Raised when the input is missing or invalid. The target table is left unchanged."""


class UnreadableFileError(LoadRefused):
    """Raised when a file cannot be read, for example after a truncated download."""

    def __init__(self, filename: str, cause: str) -> None:
        super().__init__(f"{filename} cannot be read: {cause}")
        self.filename = filename


@contextmanager
def refusal_reported() -> Iterator[None]:
    """Log and suppress ``LoadRefused`` so that later loads still run."""
    try:
        yield
    except LoadRefused as rejection:
        log.warning("Load refused: %s", rejection)
