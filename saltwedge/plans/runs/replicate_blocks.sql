-- uses: vial_blocks
SELECT * EXCLUDE (legacy, measured_at) FROM vial_blocks WHERE NOT legacy
