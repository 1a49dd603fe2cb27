"""Signal handling for graceful shutdown of streaming jobs."""

import signal
from threading import Event

from guichet.streaming.job import RunningJob


def run_until_signalled(job: RunningJob) -> None:
    """Wait for the job to finish. Ctrl-C or SIGTERM stops it gracefully and counts as success."""
    stop_event = Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        job.wait(stop_event)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
