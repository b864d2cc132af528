"""Statistical models: regression, area clustering, forecasting, imputation and screening."""
