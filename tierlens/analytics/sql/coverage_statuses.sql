SELECT unnest([2, 1, 0.5, 0]::DOUBLE[]) AS best_effectiveness,
       unnest(['Super effective', 'Neutral', 'Resisted', 'Immune']) AS coverage_status
