-- uses: trim_runs
-- The rows left under the current rules, and again, marked legacy, those left under the older ones.
SELECT *
FROM (SELECT *, unnest([false, true]) AS legacy FROM typed_injections JOIN trim_runs USING (raw_file, row_no))
WHERE cut_reason IS NULL AND (legacy OR excluded = 0)
