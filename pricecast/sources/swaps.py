"""All-or-nothing replacement of a directory's subdirectories, built on individual renames.

New subdirectories are written to a hidden staging directory, then committed by a marker in `_swap`.
The marker's name records the phase: `retiring` moves the old subdirectories out, then `arriving`
moves the new ones in. If a writer fails at any point, `get_committed_paths` resolves to either all
old or all new subdirectories, and the next writer completes the swap. External readers see a
consistent directory whenever `_swap` contains no marker.

Only one writer per directory is supported at a time. Avoid reading while renames are in progress.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from pricecast.sources.files import create_marker, list_file_names, is_folder, move

_RETIRING, _ARRIVING = "retiring", "arriving"


@contextmanager
def replacement(spark: SparkSession, path: str, prefix: str) -> Iterator[str]:
    """Yield a staging path whose `prefix*` subdirectories replace all those of `path` on exit.

    The old subdirectories are archived under `_replaced`. If the block raises, nothing is replaced.
    """
    complete_pending_swap(spark, path, prefix)
    swap_id = uuid.uuid4().hex
    yield _staging_path(path, swap_id)
    create_marker(spark, _marker_path(path, _RETIRING, swap_id))
    complete_pending_swap(spark, path, prefix)


def complete_pending_swap(spark: SparkSession, path: str, prefix: str) -> None:
    """Apply the remaining renames of a committed swap, if one is pending."""
    while pending := _find_pending_swap(spark, path):
        phase, swap_id = pending
        staging_dir = _staging_path(path, swap_id)
        source, target, next_marker = {
            _RETIRING: (
                path,
                f"{path}/_replaced/{swap_id}",
                _marker_path(path, _ARRIVING, swap_id),
            ),
            _ARRIVING: (staging_dir, path, f"{staging_dir}/_arrived"),
        }[phase]
        for name in list_file_names(spark, source):
            if name.startswith(prefix):
                move(spark, f"{source}/{name}", f"{target}/{name}")
        move(spark, _marker_path(path, phase, swap_id), next_marker)


def get_committed_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the paths that hold the committed data: just `path`, unless a swap was interrupted."""
    if not (pending := _find_pending_swap(spark, path)):
        return [path]
    phase, swap_id = pending
    return (
        [_staging_path(path, swap_id), path]
        if phase == _ARRIVING
        else [_staging_path(path, swap_id)]
    )


def _find_pending_swap(spark: SparkSession, path: str) -> list[str] | None:
    markers = list_file_names(spark, f"{path}/_swap") if is_folder(spark, path) else []
    return markers[0].split("-") if markers else None


def _marker_path(path: str, phase: str, swap_id: str) -> str:
    return f"{path}/_swap/{phase}-{swap_id}"


def _staging_path(path: str, swap_id: str) -> str:
    return f"{path}/_staging/{swap_id}"
