-- uses: backfill_grid, place_queries
SELECT backfill_grid.*, epoch(requested_at)::BIGINT AS dt,
    '/3.0/onecall/timemachine?' || position || '&dt=' || dt || '&units=metric' AS path
FROM backfill_grid JOIN place_queries USING (name)
