SELECT
    *,
    row_no = min(row_no) OVER (PARTITION BY dataset, raw_file) AS is_first,
    len([cell FOR cell IN cells IF cell <> '']) AS filled
FROM lab_sheets
