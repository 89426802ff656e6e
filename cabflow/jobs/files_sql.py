"""DuckDB statements that state what the landed-file jobs return (default parameters)."""

FILE_STATS_SQL = """
select file_name, sum(octet_length(encode(line)) + 1) as bytes, count(*) as lines,
       greatest(count(*) - 1, 0) as data_rows
from landed_lines group by file_name
"""

_GREEN_FILES = """
select file_name, substr(file_name, 16, 7) as file_month,
       count(*) filter (where line_no > 1) as data_lines
from landed_lines where file_name like 'green\\_tripdata\\_%' escape '\\'
group by file_name
"""

YEARLY_ROW_COUNTS_SQL = f"""
with f as ({_GREEN_FILES}),
m as (select cast(substr(file_month, 6, 2) as integer) as month, sum(data_lines) as rows
      from f where file_month like '2020-%' group by 1),
months as (select cast(range as integer) as month from range(1, 13)),
monthly as (select months.month, coalesce(m.rows, 0) as rows, m.month is null as missing
            from months left join m using (month))
select month, cast(rows as bigint) as rows, missing from monthly
union all select null, cast(sum(rows) as bigint), false from monthly
"""

READ_MONTHS_SQL = f"""
with f as ({_GREEN_FILES}),
months as (select '2020-' || lpad(cast(range as varchar), 2, '0') as file_month from range(1, 13))
select months.file_month, count(f.file_name) as files,
       cast(coalesce(sum(f.data_lines), 0) as bigint) as data_lines,
       case when count(f.file_name) > 0 then 'loaded' else 'missing' end as status
from months left join f using (file_month) group by months.file_month
"""
