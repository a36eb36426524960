SELECT id, eid, revision_id, entityid, type, state
FROM connection_revisions
WHERE lower(type) = 'saml20-sp' AND lower(state) = 'testaccepted'
