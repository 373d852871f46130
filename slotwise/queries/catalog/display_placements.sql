-- needs: campaign_placements
SELECT * FROM campaign_placements WHERE campaign_type <> 'video'
