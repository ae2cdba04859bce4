"""Land an export table as several parquet files, the way change files arrive over time."""

from __future__ import annotations

import shutil

import duckdb


def land_parts(src_folder: str, dest_folder: str, name: str, parts: int, order: str = "landed_at",
               start: int = 0, stop: int | None = None, suffix: str = "") -> None:
    """Copy table ``name`` into ``parts`` files ordered by ``order``; write parts [start, stop)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    src = f"{src_folder}/{name}.parquet"
    stop = parts if stop is None else stop
    for i in range(start, stop):
        con.execute(f"""COPY (SELECT * EXCLUDE (rn) FROM (
                          SELECT *, ntile({parts}) OVER (ORDER BY {order}) - 1 AS rn FROM read_parquet('{src}'))
                        WHERE rn = {i}) TO '{dest_folder}/{name}_{i:03d}{suffix}.parquet' (FORMAT parquet)""")


def copy_table(src_folder: str, dest_folder: str, name: str) -> None:
    shutil.copy(f"{src_folder}/{name}.parquet", f"{dest_folder}/{name}.parquet")
