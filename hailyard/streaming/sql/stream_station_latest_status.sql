SELECT DISTINCT ON (station_id)
       station_id, last_updated, num_bikes_available, num_docks_available, is_installed, is_renting, last_reported
FROM (${reports/station_readings})
WHERE station_id IS NOT NULL AND last_updated IS NOT NULL
ORDER BY last_updated DESC, snapshot_id DESC, place DESC
