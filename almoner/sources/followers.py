"""Subscriptions that keep derived state, such as a session's views, in sync with a store's published version."""

import logging
import time
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock, Thread

from pyspark.sql import SparkSession


@dataclass
class StoreSubscriber:
    """Calls ``refresh`` whenever the ``version`` of the store in ``folder`` changes."""

    folder: str
    version: Callable[[], int]
    refresh: Callable[[], object]
    _seen: int | None = None
    _refreshing: Lock = field(default_factory=Lock)

    def catch_up(self) -> object:
        with self._refreshing:
            if (version := self.version()) == self._seen:
                return None
            result, self._seen = self.refresh(), version
            return result


_lock = Lock()
_subscribers: dict[tuple[SparkSession, str], StoreSubscriber] = {}
_running_jobs: Counter[str] = Counter()


def subscribe(
    spark: SparkSession, name: str, subscriber: StoreSubscriber, poll_seconds: float
) -> object:
    """Register a subscriber, refresh it immediately and return the result.

    Replaces the session's existing subscriber with the same name. Changes published by this application are picked up
    immediately, and external changes within ``poll_seconds``.
    """

    def poll() -> None:
        time.sleep(poll_seconds)
        while _subscribers.get((spark, name)) is subscriber:
            _notify_subscriber(subscriber)
            time.sleep(poll_seconds)

    with _lock:
        _subscribers[spark, name] = subscriber
    Thread(target=poll, name=f"follow {name}", daemon=True).start()
    return subscriber.catch_up()


@contextmanager
def told_afterwards(folder: str) -> Iterator[None]:
    """Defer notifying a store's subscribers until this block and all other such blocks on the store have exited."""
    with _lock:
        _running_jobs[folder] += 1
    try:
        yield
    finally:
        with _lock:
            _running_jobs[folder] -= 1
            store_subscribers = [
                subscriber
                for subscriber in _subscribers.values()
                if subscriber.folder == folder
            ]
        for subscriber in store_subscribers:
            _notify_subscriber(subscriber)


def _notify_subscriber(subscriber: StoreSubscriber) -> None:
    """Sync a subscriber unless notifications for its store are deferred.

    A subscriber error must not fail the publishing job, so it is logged and the next poll retries.
    """
    if not _running_jobs[subscriber.folder]:
        try:
            subscriber.catch_up()
        except Exception:
            logging.getLogger(__name__).exception(
                "Could not follow %s", subscriber.folder
            )
