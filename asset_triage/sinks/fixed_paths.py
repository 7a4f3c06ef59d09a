"""Expose outputs at fixed paths, so external tools can find them without reading a manifest.

File systems cannot swap multiple folders atomically, so a snapshot first commits a move plan that maps
each path to its source subfolder, then applies the moves. Each output has a marker file naming its
subfolder, so any reader or writer can determine the pending moves at any time and complete them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from asset_triage.errors import InputError
from asset_triage.scaling.columns import summarize
from asset_triage.sinks.files import Folder

# Maps each fixed path to the subfolder that supplies its output, or to None if the path should not exist.
MovePlan = Mapping[str, str | None]

_OWNER_MARKER = "_edition"


def get_owner(root: Folder, name: str) -> str | None:
    """Return the subfolder that owns the output currently at a fixed path, if any."""
    return (
        root.read(f"{name}/{_OWNER_MARKER}")
        if root.exists(f"{name}/{_OWNER_MARKER}")
        else None
    )


def prepare_moves(root: Folder, subfolder: str, names: Sequence[str]) -> MovePlan:
    """Write owner markers for the named outputs in `subfolder` and return the move plan. Missing outputs map to None.

    Raises:
        InputError: A fixed path contains data that no snapshot wrote.
    """
    if unmanaged_paths := [
        root.path(name)
        for name in names
        if root.exists(name) and not get_owner(root, name)
    ]:
        raise InputError(
            f"Not written by this library, and in the way: {', '.join(unmanaged_paths)}"
        )
    move_plan = {
        name: subfolder if root.exists(f"{subfolder}/{name}") else None
        for name in names
    }
    for name in filter(move_plan.get, names):
        root.create(f"{subfolder}/{name}/{_OWNER_MARKER}", subfolder)
    return move_plan


def apply_moves(
    root: Folder, promised: MovePlan, is_current: Callable[[], bool]
) -> None:
    """Apply the pending moves, stopping if a newer plan supersedes this one."""
    for move in due_moves(root, promised):
        if not is_current():
            return
        try:
            root.move(*move)
        except (OSError, Py4JJavaError):
            # The writer and a reader can race on the same move. Ignore the error if it was already applied.
            if is_current() and move in due_moves(root, promised):
                raise


def due_moves(root: Folder, promised: MovePlan) -> list[tuple[str, str]]:
    """Return the pending moves: old outputs back to their subfolders, then new outputs to the fixed paths.

    This order ensures that the paths never expose a mix of two runs. The first output is moved out
    last and replaced first, so it is missing only between two consecutive moves.
    """
    owners = {name: get_owner(root, name) for name in promised}
    stale_names = [
        name
        for name in promised
        if owners[name] != promised[name] and (owners[name] or not root.exists(name))
    ]
    outgoing_moves = [
        (name, f"{owners[name]}/{name}")
        for name in reversed(stale_names)
        if owners[name]
    ]
    incoming_moves = [
        (f"{promised[name]}/{name}", name) for name in stale_names if promised[name]
    ]
    return outgoing_moves + [move for move in incoming_moves if root.exists(move[0])]


def is_content_unchanged(root: Folder, promised: MovePlan) -> bool:
    """Return whether the fixed paths already match the planned outputs, ignoring file names."""
    if any(
        root.exists(name) != bool(subfolder) for name, subfolder in promised.items()
    ):
        return False
    path_pairs = [
        (name, f"{subfolder}/{name}")
        for name, subfolder in promised.items()
        if subfolder
    ]
    if not path_pairs or any(
        root.usage(published) != root.usage(staged) for published, staged in path_pairs
    ):
        return False
    published, staged = (
        _compute_file_digests(root, names) for names in zip(*path_pairs, strict=True)
    )
    return staged.exceptAll(published).isEmpty()


def _compute_file_digests(root: Folder, names: Sequence[str]) -> DataFrame:
    """Return each file's parent folder name, line count and order-independent checksum of its lines."""
    lines_df = root.spark.read.text(
        list(map(root.path, names)), lineSep="\n", recursiveFileLookup=True
    )
    digests_df = summarize(
        lines_df.selectExpr("_metadata.file_path", "value"),
        ["file_path"],
        lines="count(1)",
        checksum="sum(CAST(xxhash64(value) AS decimal(28)))",
    )
    return digests_df.selectExpr("split_part(file_path, '/', -2)", "lines", "checksum")
