SELECT id, eid, revision_id, key, value, created
FROM entity_metadata
WHERE lower(key) IN ('contacts:0:emailaddress', 'contacts:0:contacttype', 'contacts:0:givenname', 'contacts:0:surname', 'contacts:1:emailaddress', 'contacts:1:contacttype', 'contacts:1:givenname', 'contacts:1:surname', 'contacts:2:emailaddress', 'contacts:2:contacttype', 'contacts:2:givenname', 'contacts:2:surname')
