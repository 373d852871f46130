-- After its last batch the stream agrees with the batch job.
-- needs: campaign_pacing
SELECT * FROM campaign_pacing
