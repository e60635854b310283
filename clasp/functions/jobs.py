"""Job ids and job paths as Column expressions.

Job ids are strings: a submission time formatted as ``yyyyMMddHHmmss`` or any
caller-chosen string.  They are never parsed as numbers, so ``0011234`` keeps
its zeros.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def job_id_from_path(path: Column | str) -> Column:
    """File name up to its first ``_``; the whole name when it has none."""
    return F.substring_index(file_name(path), "_", 1)


def job_id_from_time(ts: Column | str) -> Column:
    """Format a timestamp as the 14-digit job id (no zone shift, fraction dropped).

    The digits come from the time as it reads: ``date_format`` would first place it in the session's
    time zone, where an hour is missing each spring.
    """
    return F.regexp_replace(F.substring(_col(ts).cast("string"), 1, 19), "[^0-9]", "")


def result_folder_job(path: Column | str) -> Column:
    """Job id of a result part file: the folder right after ``spark-result/``."""
    return F.regexp_extract(_col(path), r"(?:^|/)spark-result/([^/]*)/", 1)


def part_number(path: Column | str) -> Column:
    """The number after ``part-`` in a part file's name, as an INT."""
    digits = F.regexp_extract(file_name(path), r"^part-([0-9]+)", 1)
    return F.when(digits != "", digits.cast("int"))


def staged_path(source, job_id, dataset_name, file_path, bucket: str) -> Column:
    """Where a run's input snapshot is stored."""
    hf = F.concat(F.lit(f"s3a://{bucket}/test-data/"), _col(job_id), F.lit("_"), _col(dataset_name), F.lit(".csv"))
    own = F.regexp_replace(
        F.regexp_replace(_col(file_path), r"^s3://", "s3a://"),
        r"^(.*?)streamlit-data",
        "$1test-data",
    )
    return F.when(_col(source) == "hf", hf).when(_col(source) == "own", own)


def result_folder(job_id, bucket: str) -> Column:
    return F.concat(F.lit(f"s3a://{bucket}/spark-result/"), _col(job_id), F.lit("/"))


def merged_path(job_id, bucket: str) -> Column:
    return F.concat(F.lit(f"s3://{bucket}/result/"), _col(job_id), F.lit(".csv"))


def new_job_id(now: _dt.datetime | None = None) -> str:
    """A fresh job id: the 14-digit local time plus a random suffix.

    Two submissions in the same second still get different ids, and the id
    holds no ``_``, so a file name ``<id>_<name>.csv`` maps back to it.
    """
    stamp = (now or _dt.datetime.now()).strftime("%Y%m%d%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
