"""One fixed partition folder per batch, so that any Parquet reader scanning a table sees each row exactly once.

::

    <table>/BatchDate=<date>/[accepted/]part-*.parquet     latest delivery of the batch
    <table>/BatchDate=<date>/append-<id>/part-*.parquet    streaming appends to the batch
    <table>/_writes/<write>/BatchDate=<date>/              staged and superseded writes, ignored by readers

A write is staged and verified under ``_writes``, and that path remains its permanent identifier. It is moved to the
partition folder when published and moved back when superseded, where earlier table versions can still read it.
"""

from collections.abc import Sequence

from tallyhouse.sources.filesystem import Location

BATCH_PARTITION_COLUMN = "BatchDate"
WRITES_FOLDER = "_writes"
DELIVERY, APPEND = "delivery-", "append-"


def is_append(write: str) -> bool:
    return write.split("/")[2].startswith(APPEND)


def published_folder(write: str) -> str:
    """Return the path of a write while it is published. All paths are relative to the tables' root folder."""
    table, _, write_name, partition = write.split("/")
    return (
        f"{table}/{partition}/{write_name}"
        if is_append(write)
        else f"{table}/{partition}"
    )


def resolve_write_path(root: Location, write: str) -> str:
    return write if (root / write).exists() else published_folder(write)


def swap_published_writes(
    root: Location, old_writes: Sequence[str], new_writes: Sequence[str]
) -> None:
    """Replace ``old_writes`` with ``new_writes`` in one batch's partition folder. Safe to retry if interrupted."""
    for write in reversed(old_writes):
        if write not in new_writes:
            (root / published_folder(write)).move_to(root / write)
    for write in new_writes:
        if write not in old_writes and (root / write).exists():
            if not is_append(write) and all(map(is_append, old_writes)):
                # Appends or another program may have created a partition folder that no write owns. Move it aside.
                (root / published_folder(write)).move_to(root / f"{write}.displaced")
            (root / write).move_to(root / published_folder(write))
