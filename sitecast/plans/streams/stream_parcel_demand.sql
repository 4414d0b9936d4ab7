SELECT *
FROM $daily_parcel_demand
