"""Tests that the documentation covers every job."""

from pathlib import Path

from inkmill.jobs import all_jobs

ROOT = Path(__file__).parent.parent


def test_readme_lists_every_job():
    readme = (ROOT / "README.md").read_text("utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []


def test_job_docs_include_every_docstring_summary():
    job_docs = (ROOT / "docs" / "jobs.md").read_text("utf-8")
    entries = {
        name: f"### `{name}`\n\n{job.__doc__.splitlines()[0]}"
        for name, job in all_jobs().items()
    }
    assert [name for name, entry in entries.items() if entry not in job_docs] == []
