import pytest

from asset_triage.sinks import fixed_paths
from asset_triage.sinks.editions import load_current_snapshot, begin_snapshot
from tests.builders import FIXED_PATHS, stopping_at_move


def present(spark, folder, text, names=FIXED_PATHS):
    with begin_snapshot(spark, str(folder)) as pending_snapshot:
        for name in names:
            (folder / pending_snapshot.subfolder / name).mkdir(parents=True)
            (
                folder
                / pending_snapshot.subfolder
                / name
                / f"part-{pending_snapshot.subfolder}"
            ).write_text(text)
        return pending_snapshot.present(FIXED_PATHS)


def read_published_files(folder):
    return {
        name: path.read_text()
        for name in FIXED_PATHS
        for path in (folder / name).glob("part-*")
    }


@pytest.mark.parametrize("moves", range(6))
def test_loading_snapshot_completes_interrupted_moves(
    spark, tmp_path, monkeypatch, moves
):
    first_snapshot = present(spark, tmp_path, "first")
    with stopping_at_move(monkeypatch, moves):
        present(spark, tmp_path, "second")
    assert len(set(read_published_files(tmp_path).values())) <= 1 and (
        "tables" in read_published_files(tmp_path)
    ) == (moves != 3)

    assert load_current_snapshot(spark, str(tmp_path)).number == 2
    assert read_published_files(tmp_path) == dict.fromkeys(FIXED_PATHS, "second")
    assert read_published_files(tmp_path / first_snapshot.subfolder) == dict.fromkeys(
        FIXED_PATHS, "first"
    )


def test_recovery_resumes_after_repeated_interruptions(spark, tmp_path, monkeypatch):
    present(spark, tmp_path, "first")
    with stopping_at_move(monkeypatch, 0):
        present(spark, tmp_path, "second", ["tables"])
    for _ in range(3):
        with stopping_at_move(monkeypatch, 1):
            load_current_snapshot(spark, str(tmp_path))
    load_current_snapshot(spark, str(tmp_path))
    assert (
        read_published_files(tmp_path) == {"tables": "second"}
        and not (tmp_path / "figures").exists()
    )


@pytest.mark.parametrize("moves", range(6))
def test_publish_succeeds_after_interrupted_run(spark, tmp_path, monkeypatch, moves):
    present(spark, tmp_path, "first")
    with stopping_at_move(monkeypatch, moves):
        present(spark, tmp_path, "second")
    present(spark, tmp_path, "third")
    assert read_published_files(tmp_path) == dict.fromkeys(FIXED_PATHS, "third")


def test_publish_succeeds_when_concurrent_reader_completes_moves_first(
    spark, tmp_path, monkeypatch
):
    present(spark, tmp_path, "first")
    original_due_moves = fixed_paths.due_moves

    def simulate_concurrent_reader(root, planned_moves):
        pending_moves = original_due_moves(root, planned_moves)
        if pending_moves:
            monkeypatch.setattr(fixed_paths, "due_moves", original_due_moves)
            load_current_snapshot(spark, str(tmp_path))
        return pending_moves

    monkeypatch.setattr(fixed_paths, "due_moves", simulate_concurrent_reader)
    present(spark, tmp_path, "second")
    assert read_published_files(tmp_path) == dict.fromkeys(FIXED_PATHS, "second")


def test_stale_snapshot_does_not_move_files(spark, tmp_path):
    first_snapshot = present(spark, tmp_path, "first")
    present(spark, tmp_path, "second", ["tables"])
    first_snapshot.settle()
    assert (
        read_published_files(tmp_path) == {"tables": "second"}
        and first_snapshot.locate("figures") == f"{first_snapshot.folder}/figures"
    )


def test_recovery_preserves_externally_created_directory(spark, tmp_path, monkeypatch):
    with stopping_at_move(monkeypatch, 0):
        present(spark, tmp_path, "first")
    (tmp_path / "figures").mkdir()
    snapshot = load_current_snapshot(spark, str(tmp_path))
    assert set(read_published_files(tmp_path)) == {
        "tables",
        "refused_files",
    } and snapshot.locate("figures").startswith(snapshot.folder)


def test_rerun_commits_snapshot_only_if_published_content_differs(spark, tmp_path):
    present(spark, tmp_path, "same")
    paths_before = set(tmp_path.rglob("*"))
    assert (
        present(spark, tmp_path, "same").number == 1
        and set(tmp_path.rglob("*")) == paths_before
    )
    assert present(spark, tmp_path, "sane").number == 2
    (tmp_path / "tables" / "stale").touch()
    assert (
        present(spark, tmp_path, "sane").number == 3
        and not (tmp_path / "tables" / "stale").exists()
    )
