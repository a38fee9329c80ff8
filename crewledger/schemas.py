"""Schemas for the source tables, their CSV extracts and the JSON profile.

The source database enforces no key constraints, so every column is nullable and any id may be
duplicated or orphaned.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ID = LongType()
_STRING = StringType()
_TIMESTAMP = TimestampType()
_EMPLOYEE_DETAILS = {
    "full_name": _STRING,
    "phone_numbers": _STRING,
    "profilejson": _STRING,
    "dept_id": _ID,
    "manager_id": _ID,
    "hire_date": DateType(),
}

CORE_TABLES = ("projects", "assignments", "employees", "departments")

TABLES = {
    "projects": _struct(proj_id=_ID, proj_name=_STRING, dept_id=_ID),
    "assignments": _struct(
        emp_id=_ID,
        proj_id=_ID,
        hours_per_week=IntegerType(),
        assigned_at=_TIMESTAMP,
        exported_at=_TIMESTAMP,
    ),
    "employees": _struct(emp_id=_ID, **_EMPLOYEE_DETAILS),
    "departments": _struct(dept_id=_ID, dept_name=_STRING, site=_STRING),
    "employee_updates": _struct(
        update_id=_ID,
        emp_id=_ID,
        op=_STRING,
        changed_at=_TIMESTAMP,
        **_EMPLOYEE_DETAILS
    ),
    "extract_files": _struct(
        file_id=_ID,
        folder=_STRING,
        file_name=_STRING,
        quoting=_STRING,
        arrived_at=_TIMESTAMP,
        csv_text=_STRING,
    ),
}

# Branch office extracts can contain half hours and have no export timestamp.
EXTRACTS = {
    "projects": TABLES["projects"],
    "assignments": _struct(
        emp_id=_ID, proj_id=_ID, hours_per_week=DoubleType(), assigned_at=_TIMESTAMP
    ),
    "employees": TABLES["employees"],
    "departments": TABLES["departments"],
}

PROFILE = _struct(experience=IntegerType(), skills=ArrayType(_STRING))
