"""A lease-based lock that serializes warehouse loads across processes."""

from __future__ import annotations

import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from quaymart.storage.folders import Folder, OwnedFolder

LEASE_SECONDS = 120.0
_MAX_BACKOFF_SECONDS = 0.5


@contextmanager
def take_turn(claims: Folder, lease_seconds: float = LEASE_SECONDS) -> Iterator[None]:
    """Wait for an exclusive lock and hold it for the duration of the block.

    A heartbeat thread renews the lease. If the holder crashes, the lease expires after
    ``lease_seconds``, so stale locks need no manual cleanup.
    """
    lease = _acquire_lock(claims, lease_seconds)
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease_seconds / 4):
            lease.set_change_time(time.time())

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease.remove()


def _acquire_lock(claims: Folder, lease_seconds: float) -> OwnedFolder:
    """Acquire the lock, retrying with random backoff while another lease is active.

    Each process creates its lease before checking for others, so if two race, at least one
    detects the conflict and backs off.
    """
    while True:
        lease = OwnedFolder(claims, "claim")
        lease.create()
        renewal_times = claims.change_times()
        now = renewal_times.pop(lease.name)
        if all(
            now - renewed_at > lease_seconds for renewed_at in renewal_times.values()
        ):
            return lease
        lease.remove()
        time.sleep(random.uniform(0, _MAX_BACKOFF_SECONDS))
