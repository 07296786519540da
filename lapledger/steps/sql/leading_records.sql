-- uses: played_summaries
SELECT map_name, campaign, username, best_time, record_medal, points FROM played_summaries
