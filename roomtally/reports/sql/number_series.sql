SELECT row_number() OVER () AS generated_number FROM ad_impressions
