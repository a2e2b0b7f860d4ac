"""A lease-based lock on shared storage that prevents concurrent runs."""

import logging
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from gridrisk.sources.files import FileStore

log = logging.getLogger(__name__)

_RELEASED = "released"


class AlreadyRunning(RuntimeError):
    """Another run holds the lease."""


@contextmanager
def exclusive_run(
    spark: SparkSession, folder: str, expiry: timedelta = timedelta(minutes=10)
) -> Iterator[Callable[[], None]]:
    """Acquire and hold the lease stored in ``folder``, or raise ``AlreadyRunning``.

    A run acquires the lease by creating the next numbered lock file, which only one run can do, and
    renews it from a heartbeat thread. A killed run's lease expires after ``expiry``. Since that can
    also happen to a stalled run, this yields a function to call before each step, which raises if
    another run has acquired the lease.
    """
    file_store = FileStore(spark)
    last_id = file_store.last_number(f"{folder}/ticket-")
    previous_lock_path = f"{folder}/ticket-{last_id}"
    lock_path = f"{folder}/ticket-{last_id + 1}"
    is_held = (
        last_id > 0
        and file_store.read_text(previous_lock_path) != _RELEASED
        and time.time() - file_store.modified_at(previous_lock_path)
        < expiry.total_seconds()
    )
    if is_held or not file_store.create_new(lock_path):
        raise AlreadyRunning(f"Another run holds the lease in {folder}.")

    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(expiry.total_seconds() / 4):
            try:
                file_store.write_text(lock_path, "held")
            except Py4JError:
                log.exception("Could not renew the lease in %s; trying again.", folder)

    def check_lease() -> None:
        if file_store.exists(f"{folder}/ticket-{last_id + 2}"):
            raise AlreadyRunning(
                f"The lease in {folder} lapsed, and another run has taken it."
            )

    heartbeat = threading.Thread(target=renew_lease, daemon=True)
    heartbeat.start()
    try:
        yield check_lease
    finally:
        stop_event.set()
        heartbeat.join()
        file_store.write_text(lock_path, _RELEASED)
