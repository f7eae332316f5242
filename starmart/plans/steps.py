"""Named job steps for logging progress and reporting where a job failed."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

logger = logging.getLogger(__name__)


class StepFailedError(RuntimeError):
    """Raised when the step ``name`` fails. The original exception is chained as the cause."""

    def __init__(self, name: str, error: Exception):
        super().__init__(f"step '{name}' failed: {error}")
        self.name = name


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log the block's outcome under ``name``, and raise ``StepFailedError`` on failure."""
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        logger.error("step '%s' failed: %s", name, error)
        raise StepFailedError(name, error) from error
    logger.info("step '%s' succeeded in %.1f s", name, time.monotonic() - start_time)
