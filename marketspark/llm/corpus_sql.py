"""What some corpus queries return, in plain SQL (DuckDB) over the landed tables."""

FILL_IN_MIDDLE_SQL = """
with drawn as (
  select doc_id, coalesce(text, '') as text, length(coalesce(text, '')) as n, sha256('1:' || doc_id) as h from documents),
numbers as (
  select *, ('0x' || h[1:8])::bigint as h1, ('0x' || h[9:16])::bigint as h2, ('0x' || h[17:24])::bigint as h3, ('0x' || h[25:32])::bigint as h4
  from drawn),
cuts as (
  select *, least(h1 % (n + 1), h2 % (n + 1)) as a, greatest(h1 % (n + 1), h2 % (n + 1)) as b,
    case when n = 0 or contains(text, '<P>') or contains(text, '<S>') or contains(text, '<M>') or h3 % 100 >= 90 then 'plain'
         when h4 % 100 < 20 then 'spm' else 'psm' end as form
  from numbers),
parts as (
  select *, substring(text, 1, a) as prefix, substring(text, a + 1, b - a) as middle, substring(text, b + 1) as suffix from cuts)
select doc_id, n, form, case when form != 'plain' then a end as prefix_chars, case when form != 'plain' then b - a end as middle_chars,
  sha256(case form when 'psm' then '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                   when 'spm' then '<S>' || suffix || '<P>' || prefix || '<M>' || middle else text end) as output_sha256,
  sha256(text) as restored_sha256
from parts
"""

SOURCE_DIVERGENCE_SQL = r"""
with docs as (
  select row_number() over () as id, coalesce(lang, '') as lang, coalesce(source, '') as source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                       '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as words
  from documents),
words as (select id, lang, source, unnest(words) as term from docs),
terms as (select lang, term, count(*) as n from words group by all having count(distinct id) >= 10),
langs as (select lang, count(*) as v, sum(n) as total from terms group by lang),
counts as (select lang, source, term, count(*) as n from words semi join terms using (lang, term) group by all),
groups as (
  select lang, source, coalesce(any_value(v), 0) as v, coalesce(any_value(langs.total), 0) as lang_total, coalesce(sum(n), 0) as total
  from (select distinct lang, source from docs) left join langs using (lang) left join counts using (lang, source) group by all),
shares as (
  select g.lang, g.source, t.term, coalesce(c.n, 0) as n,
    1 + 1000000000::hugeint * (coalesce(c.n, 0) + 2) // (g.total + 2 * v)::hugeint as p,
    1 + 1000000000::hugeint * (t.n + 2) // (lang_total + 2 * v)::hugeint as q
  from groups g join terms t using (lang) left join counts c using (lang, source, term)),
pairs as (
  select a.lang, a.source, 'pair' as part, b.source as item,
    coalesce((select sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) from shares x join shares y using (lang, term)
              where x.lang = a.lang and x.source = a.source and y.source = b.source), 0)::bigint as value
  from groups a join groups b on a.lang = b.lang and a.source != b.source),
own as (
  select lang, source, 'term' as part, term as item, ((p - q) * (p - q) // (p + q))::bigint as value from shares where n > 0 and p > q),
ranked as (
  select *, row_number() over (partition by lang, source, part order by value desc, item)::int as rank
  from (select * from pairs union all select * from own))
select * from ranked where part = 'pair' or rank <= 10
"""
