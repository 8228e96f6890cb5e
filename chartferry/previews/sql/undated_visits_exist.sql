SELECT DISTINCT true AS found FROM appointment WHERE start_at IS NULL
