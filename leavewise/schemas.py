"""Column names, layer schemas and fixed values shared by every job."""

from pyspark.sql import types as T

# The seven columns of one raw leave record, in file order.
RECORD_COLUMNS = [
    "employee_id",
    "employee_name",
    "department",
    "vacation_start",
    "vacation_end",
    "absences",
    "status",
]

# Raw table columns that describe the delivery, not the record.
DELIVERY_COLUMNS = ["received_at", "source_file"]

PROCESSING_DATE = "processing_date"
BRONZE_COLUMNS = RECORD_COLUMNS + [PROCESSING_DATE]
SILVER_COLUMNS = BRONZE_COLUMNS + ["vacation_days", "hours"]

# Columns that identify one gold row.
GOLD_KEYS = ["employee_id", "employee_name", "department"]
GOLD_COLUMNS = GOLD_KEYS + [
    "total_worked_hours",
    "total_absences",
    "avg_hours_per_period",
    "max_hours_in_period",
    "min_hours_in_period",
]

# Hours credited for one leave day.
HOURS_PER_DAY = 8

# Status values as the HR system sends them.
STATUS_ACTIVE = "ativo"
STATUS_INACTIVE = "inativo"

RAW_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.IntegerType()),
        T.StructField("employee_name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("vacation_start", T.DateType()),
        T.StructField("vacation_end", T.DateType()),
        T.StructField("absences", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

LEAVE_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("employee_name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("vacation_start", T.DateType()),
        T.StructField("vacation_end", T.DateType()),
        T.StructField("absences", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

REGISTRY_COLUMNS = [
    "employee_id",
    "employee_name",
    "dept_id",
    "manager_id",
    "hire_date",
    "termination_date",
    "status",
    "updated_at",
]

# Tie-break order among registry versions recorded at the same instant.
REGISTRY_TIE_ORDER = [
    "dept_id",
    "manager_id",
    "status",
    "employee_name",
    "hire_date",
    "termination_date",
]

# Fields compared between consecutive registry versions, in report order.
REGISTRY_TRACKED_FIELDS = [
    "employee_name",
    "dept_id",
    "manager_id",
    "hire_date",
    "termination_date",
    "status",
]
