SELECT generation, month FROM era_month_ages WHERE age <= 12
