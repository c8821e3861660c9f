"""Report job metrics to the user regardless of how the job was launched."""

from __future__ import annotations

import logging
import sys

_log = logging.getLogger("tillhouse")


def report(message: str) -> None:
    """Log ``message`` at INFO level, falling back to stderr if logging is not configured to emit it."""
    if _log.isEnabledFor(logging.INFO) and _log.hasHandlers():
        _log.info(message)
    else:
        print(message, file=sys.stderr)
