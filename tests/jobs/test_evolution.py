"""The employee table that widens with its extracts. All people are made up for the tests."""

import pytest
from pyspark.sql.types import StructType

from crewledger.errors import LoadError, OutputError
from crewledger.jobs.evolution import (
    WORK_PROFILE_SCHEMA,
    employees_schema_evolution,
    load_evolving_employees,
)
from crewledger.sinks.widening_table import SchemaEvolvingTable
from tests.support import assert_same_rows, create_df, write_file, write_tables

DECLARED_SCHEMA = StructType().add("emp_id", "long").add("profilejson", "string")


@pytest.fixture
def load(spark, tmp_path):
    def load_files(
        csv_by_id: dict[int, str], profile_schema=WORK_PROFILE_SCHEMA
    ) -> SchemaEvolvingTable:
        for file_id, text in csv_by_id.items():
            write_file(tmp_path / "in" / f"file_id={file_id}" / "staff.csv", text)
        folders = str(tmp_path / "in"), str(tmp_path / "out")
        return load_evolving_employees(
            spark, *folders, DECLARED_SCHEMA, profile_schema, deliveries=2
        )

    return load_files


def test_schema_evolution_adds_new_columns_and_retains_missing_ones(load, tmp_path):
    load(
        {
            1: "emp_id,badge,profilejson\n1, b1 ,{'remote':true}\n1, b1 ,{'remote':true}\n"
        }
    )
    new_files = {2: "site,emp_id\nOslo,two,surplus\n,3\n", 3: "emp_id,desk\n"}
    df = load(new_files).read()
    assert df.columns[:6] == [
        "file_id",
        "emp_id",
        "profilejson",
        "experience",
        "remote",
        "badge",
    ]
    assert_same_rows(
        df.select("file_id", "emp_id", "remote", "badge", "site", "desk"),
        [
            (1, 1, True, " b1 ", None, None),
            (1, 1, True, " b1 ", None, None),
            (2, None, None, None, "Oslo", None),
            (2, 3, None, None, None, None),
        ],
    )
    output_paths = set((tmp_path / "out").rglob("*"))
    assert load({}).schema == df.schema
    assert set((tmp_path / "out").rglob("*")) == output_paths


def test_rerun_after_interruption_loads_only_missing_files(load, monkeypatch):
    original_append = SchemaEvolvingTable.append

    def fail_after_first_append(table, df, row_count):
        original_append(table, df, row_count)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SchemaEvolvingTable, "append", fail_after_first_append)
        load({i: f"emp_id\n{i}\n" for i in range(6)})
    assert_same_rows(load({}).read().select("emp_id"), zip(range(6)))


def test_column_conflicts_fail_load_before_writing(spark, load, tmp_path):
    load({1: "emp_id,badge\n1,b\n"})
    with pytest.raises(OutputError, match="experience:string clashes"):
        load({}, StructType().add("experience", "string"))
    with pytest.raises(LoadError, match="Remote"):
        load({2: "emp_id\n2\n", 3: "emp_id,Remote\n3,yes\n"})
    assert SchemaEvolvingTable(spark, str(tmp_path / "out")).read().count() == 1


def test_append_with_too_few_rows_is_not_committed(spark, tmp_path):
    with pytest.raises(OutputError, match="1 rows, not 2"):
        SchemaEvolvingTable(spark, str(tmp_path)).append(
            create_df(spark, [(1,)], "emp_id long"), 2
        )
    assert not list(tmp_path.iterdir())


def test_extra_columns_support_arbitrary_names(spark, tmp_path):
    names = [
        "record",
        "header",
        "a.b",
        "back`tick",
        " padded (x=1) ",
        "Z",
        "é",
        "*",
        "",
        "_cells",
    ]
    text = f"{','.join(names)},emp_id\n{','.join(f'<{name}>' for name in names)},5\n"
    data_dir = write_tables(
        tmp_path, extract_files=[(9, "employees", "a.csv", None, None, text)]
    )
    extra_cols = [(name, f"<{name}>") for name in sorted(names)]
    assert_same_rows(
        employees_schema_evolution(spark, data_dir), [(9, 5, extra_cols, None, None)]
    )
