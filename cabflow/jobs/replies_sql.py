"""DuckDB statements that state what the JSON reply jobs return."""

_PRODUCTS = """
select reply_id, cast(pos - 1 as integer) as position, p
from (select reply_id, unnest(json_extract(body, '$.products[*]')) as p,
             generate_subscripts(json_extract(body, '$.products[*]'), 1) as pos
      from api_replies where endpoint = 'products')
"""

READ_JSON_PRODUCTS_SQL = f"""
select reply_id, position, try_cast(json_extract_string(p, '$.id') as bigint) as product_id,
       json_extract_string(p, '$.brand') as brand,
       try_cast(json_extract_string(p, '$.price') as double) as price
from ({_PRODUCTS})
"""

PROJECT_PRODUCT_FIELDS_SQL = f"""
select reply_id, position,
       case when json_exists(p, '$.brand') then json_extract_string(p, '$.brand') else 'N/A' end as brand,
       case when json_exists(p, '$.price') then json_extract_string(p, '$.price') else 'N/A' end as price
from ({_PRODUCTS})
"""

AVG_PRICE_BY_BRAND_SQL = f"""
select brand, cast(round(sum(v) / nullif(count(v), 0), 2) as double) as avg_price
from (select case when json_exists(p, '$.brand') then json_extract_string(p, '$.brand') else 'N/A' end as brand,
             try_cast(case when json_exists(p, '$.price') then json_extract_string(p, '$.price') end
                      as decimal(28,10)) as v
      from ({_PRODUCTS}))
group by brand
"""

REGISTRY_PULL_COUNT_SQL = """
select reply_id, fetched_at,
       case when json_exists(body, '$.pull_count') then json_extract_string(body, '$.pull_count')
            else 'Not available' end as pull_count
from api_replies where endpoint = 'repository'
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
with seen as (
  select product_id, fetched_at, price
  from ({READ_JSON_PRODUCTS_SQL}) join (select reply_id, fetched_at from api_replies) using (reply_id)
  where product_id is not null and price is not null
  qualify row_number() over (partition by product_id, fetched_at order by reply_id desc, position desc) = 1),
starts as (
  select * from seen
  qualify price is distinct from lag(price) over (partition by product_id order by fetched_at))
select product_id, price, fetched_at as valid_from,
       lead(fetched_at) over (partition by product_id order by fetched_at) as valid_to
from starts
"""
