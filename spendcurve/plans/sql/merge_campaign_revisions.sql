WITH winners AS (
    SELECT DISTINCT ON (record_id) *
    FROM campaign_revisions
    ORDER BY record_id, revised_at DESC, revision_id DESC
)
SELECT record_id, advertiser_id, campaign_date, channel_used, acquisition_cost, roi, revision_id
FROM winners
WHERE change_type != 'delete'
UNION ALL
SELECT record_id, advertiser_id, campaign_date, channel_used, acquisition_cost, roi, NULL
FROM campaigns
ANTI JOIN winners USING (record_id)
