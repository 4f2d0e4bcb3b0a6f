-- uses: shared/routed
SELECT feed, stream, connection_id, received_at, value FROM routed WHERE subscribed
