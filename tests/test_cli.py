"""End-to-end CLI tests, from store initialization to exports."""

import re

import pytest

from hireledger.cli import main
from hireledger.queries import all_queries, applications
from hireledger.sources.store import Store


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_end_to_end_from_init_to_export(spark, run, sample, tmp_path):
    store = tmp_path / "store"
    output_dir = tmp_path / "out"
    as_of_args = ("--as-of", "2025-03-01")
    assert "verification_log" in run("init", store)
    run("reload", store, sample, output_dir, *as_of_args)
    event_count = Store(spark, str(store)).events.read().count()
    assert "avg_tth_hours" in run("metrics", store, output_dir, *as_of_args)
    assert "FRESH" in run("quality", store, *as_of_args)
    assert "STALE" in run("query", "data_freshness", store, "--as-of", "2025-05-01")

    assert "The quickest hire" in run("query", "metric_catalog", store)
    single_day_args = ("--first-day", "2025-03-10", "--last-day", "2025-03-10")
    backlog = run("query", "daily_stage_backlog", store, *single_day_args)
    assert set(re.findall(r"\d{4}-\d\d-\d\d", backlog)) == {"2025-03-10"}

    run("query", "time_to_hire", store, "--save", tmp_path / "detail")
    assert spark.read.parquet(str(tmp_path / "detail")).count() == event_count > 0
    assert f"{output_dir}/metrics_summary/*.csv" in run("export", store, output_dir)
    assert run("audit-exports", output_dir).count("|complete|") == 4
    export_dir = output_dir / "time_to_hire_export"
    offers_dir = output_dir / "offer_events"
    assert (export_dir / "part-00000.csv").read_text().startswith("candidate_id,name,")
    exported_df = applications.offer_events_enriched(spark, str(store))
    assert exported_df.filter(r"concat_ws('', *) RLIKE '[\r\n]'").count() > 0
    import_output = run("import-csv", store, offers_dir, "--files").replace(" ", "")
    assert (
        f"|ok|{exported_df.count()}|" in import_output
        and "malformed" not in import_output
    )


def test_commands_run_on_existing_tables(spark, run, awkward, tmp_path):
    run("adopt", tmp_path, awkward, "--tables", "candidates", "hiring_events")
    assert "failed" in run("verify", tmp_path, "--due-only")
    assert "tampered" not in run("reconcile", tmp_path, "--first-day", "2099-01-01")
    assert "tampered" in run("reconcile", tmp_path)
    assert "pending" in run("restore-labels", tmp_path, 1)
    assert "tampered" in run("reconcile", tmp_path, "--logged")
    assert "unusable" in run("record", tmp_path, awkward)
    assert "altered" in run("escalate", tmp_path, tmp_path / "legal")
    assert "files_after" in run("compact", tmp_path)
    folders = run("paths", tmp_path / "hiring_events").split()
    assert folders == Store(spark, str(tmp_path)).events.current().folders
    assert run("paths", tmp_path / "hiring_events", "--superseded").split() == []
    assert "malformed" in run("consolidate", tmp_path, awkward)
    run("stream", "department-kpis", tmp_path, awkward)
    assert "Design" in run("show", tmp_path / "department_kpis")


def test_audit_detects_checks_backdated_to_sealed_day(run, awkward, tmp_path):
    store = tmp_path / "store"
    seals_dir = tmp_path / "seals"
    run("adopt", store, awkward)
    assert "segments" in run("seal-log", store, seals_dir, "--as-of", "2031-01-02")
    assert "backdated" not in run("audit-log", store, seals_dir)
    run("verify", store, "--as-of", "2031-01-01")
    assert "backdated" in run(
        "audit-log", store, seals_dir, "--first-day", "2031-01-01"
    )


def test_saved_model_scores_new_data(run, sample, awkward, tmp_path):
    model_dir = tmp_path / "model"
    scores_dir = tmp_path / "scores"
    run("train", "time-to-hire", sample, model_dir)
    assert "predicted_hours" in run(
        "score", "time-to-hire", awkward, model_dir, "2025-01-01", scores_dir
    )


def test_lists_all_queries_with_descriptions(run):
    lines = run("queries").splitlines()
    assert [line.split()[0] for line in lines] == sorted(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_rejects_unknown_query(run):
    with pytest.raises(SystemExit):
        run("query", "no_such_query", "anywhere")
