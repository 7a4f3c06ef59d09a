SELECT observed_cap, observed_cutoff FROM survey_profile
