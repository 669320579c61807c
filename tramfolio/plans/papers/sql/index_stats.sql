SELECT kinds.kind,
       (SELECT count(*) FROM writes WHERE kinds.kind IN (writes.kind, 'total')) AS entries,
       (SELECT count(*) FROM versions) AS papers,
       (SELECT count(*) FROM writes WHERE kinds.kind IN (writes.kind, 'total'))
           / (SELECT nullif(count(*), 0) FROM versions) AS per_paper
FROM (VALUES ('category'), ('author'), ('keyword'), ('id'), ('total')) kinds(kind)
