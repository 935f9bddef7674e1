"""One writer at a time for a ledger, also after a run has died.

Locks are numbered. Lock 7 of a ledger is held from the moment its file
``_locks/000007.lock`` is created until something exists at ``_locks/000007.end``:

* a file, if the lock was released or, once it had expired, taken over;
* a folder with the rows to commit, moved there in one rename.

Only one of these can come to exist, so a run whose lock was taken over cannot
commit any more, however late it wakes up, and a commit that has been decided
cannot be taken back. Should the writer stop before the decided rows are in the
ledger, whoever takes the next lock moves them there first.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import SparkSession

from barsmith.sinks import storage

# Longer than any run takes; a run that takes longer risks only being refused at its commit.
VALID_FOR = dt.timedelta(hours=6)


class RunLockedError(RuntimeError):
    """Another run holds the ledger's lock."""


class LockLostError(RunLockedError):
    """The lock expired and another run has taken it over."""


@dataclass(frozen=True)
class Lease:
    """A held lock; ``staging`` is where its holder writes the rows to commit."""

    root: str
    number: int

    @property
    def _name(self) -> str:
        return f"{self.root}/_locks/{self.number:06d}"

    @property
    def staging(self) -> str:
        return f"{self._name}.staged"

    @property
    def end(self) -> str:
        return f"{self._name}.end"

    @property
    def lock(self) -> str:
        return f"{self._name}.lock"


def _last_number(spark: SparkSession, root: str) -> int:
    return max((int(n[:-5]) for n in storage.list_names(spark, f"{root}/_locks") if n.endswith(".lock")), default=0)


def acquire(spark: SparkSession, root: str, owner: str = "", valid_for: dt.timedelta = VALID_FOR) -> Lease:
    """Take the ledger's lock, or raise ``RunLockedError`` while another run's is valid.

    A lock is valid for ``valid_for`` from the time the storage gives its file.
    """
    last = Lease(root, _last_number(spark, root))
    if last.number:
        if not storage.exists(spark, last.end):
            if time.time() < storage.modified_at(spark, last.lock) + valid_for.total_seconds():
                raise RunLockedError(f"ledger {root} is locked by another run")
            storage.create_exclusive(spark, last.end, f"taken over by {owner}")
        _move_into_ledger(spark, last)
    lease = Lease(root, last.number + 1)
    if not storage.create_exclusive(spark, lease.lock, owner):
        raise RunLockedError(f"ledger {root} has just been locked by another run")
    return lease


def release(spark: SparkSession, lease: Lease) -> None:
    """End the lock without a commit; nothing happens if it has ended already."""
    storage.create_exclusive(spark, lease.end, "released")


def commit(spark: SparkSession, lease: Lease) -> None:
    """Add the staged folders to the ledger and end the lock, or raise
    ``LockLostError`` if another run has taken it over."""
    if storage.exists(spark, lease.end) or not storage.rename_new(spark, lease.staging, lease.end):
        raise LockLostError(f"the lock {lease.number} of ledger {lease.root} was taken over; nothing was committed")
    _move_into_ledger(spark, lease)


def _move_into_ledger(spark: SparkSession, lease: Lease) -> None:
    """Move what the lock's commit holds into the ledger; repeating this changes nothing."""
    if not storage.is_folder(spark, lease.end):
        return
    for folder in storage.list_names(spark, lease.end):
        source, target = f"{lease.end}/{folder}", f"{lease.root}/{folder}"
        if not storage.exists(spark, target):
            storage.rename(spark, source, target)
            continue
        for name in storage.list_names(spark, source):
            if not name.startswith(("_", ".")):
                storage.rename(spark, f"{source}/{name}", f"{target}/{name}")
