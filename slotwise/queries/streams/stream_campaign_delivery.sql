-- needs: delivery_incremental_merge
SELECT * EXCLUDE (last_dt) FROM delivery_incremental_merge
