import re
from pathlib import Path

import pytest

from spendcurve.cli import discover_table_jobs
from spendcurve.sources.tables import read_table


def _read(document):
    return (Path(__file__).parents[1] / document).read_text(encoding="utf-8")


@pytest.mark.parametrize("document", ["README.md", "docs/jobs.md"])
def test_every_job_is_documented(document):
    text = _read(document)
    assert [name for name in discover_table_jobs() if f"`{name}`" not in text] == []


def test_readme_python_example_runs(spark, odd_data):
    (example,) = re.findall(r"```python\n(.*?)```", _read("README.md"), re.DOTALL)
    namespace = {"campaigns": read_table(spark, odd_data.dir, "campaigns")}
    exec(example, namespace)
    assert not namespace["plans"].filter("market IS NULL").isEmpty()
