"""DuckDB statements that state what the retrieval jobs return (default parameters)."""

BUILD_PROMPTS_SQL = """
with hits as (
  select q.item_id, d.doc_id, d.text,
         row_number() over (partition by q.item_id order by d.doc_id) as r
  from benchmark q join documents d
    on q.text is not null and d.text is not null and contains(d.text, q.text)),
picked as (
  select item_id, count(*) as hits,
         string_agg(text, chr(10) || '---' || chr(10) order by doc_id) as context
  from hits where r <= 3 group by item_id)
select q.item_id, cast(coalesce(p.hits, 0) as integer) as hits,
       case when p.hits > 0
            then 'Answer using the context.' || chr(10) || chr(10) || 'Context:' || chr(10)
                 || p.context || chr(10) || chr(10) || 'Question: ' || q.text
            else 'Answer using the context.' || chr(10) || chr(10) || 'Question: ' || q.text
       end as prompt
from benchmark q left join picked p using (item_id)
"""
