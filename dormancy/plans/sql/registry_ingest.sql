SELECT c.id AS entity_id, c.revision_nr,
       (SELECT count(*) FROM connection_revisions r WHERE r.eid = c.id) AS revisions,
       (SELECT max(revision_id) FROM connection_revisions r WHERE r.eid = c.id) AS latest_revision,
       EXISTS (SELECT 1 FROM connection_revisions r WHERE r.eid = c.id AND r.revision_id = c.revision_nr) AS pointer_found,
       coalesce(c.revision_nr = (SELECT max(revision_id) FROM connection_revisions r WHERE r.eid = c.id), false)
           AS pointer_is_latest,
       (SELECT count(*) FROM entity_metadata m WHERE m.eid = c.id AND m.revision_id = c.revision_nr) AS metadata_rows
FROM connections c
