-- uses: shared/screened
SELECT feed, connection_id, received_at, stream FROM screened
