"""Schemas for the input, stage and warehouse tables, as ``{column name: SQL type}`` mappings."""

from collections.abc import Mapping

Schema = Mapping[str, str]

MONEY_TYPE = "decimal(28,2)"
LINE_REVENUE_TYPE = "decimal(20,2)"

LINE_SCHEMA = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "price": "decimal(10,2)",
    "customer_id": "string",
    "country": "string",
}
LANDED_LINE_SCHEMA = {**LINE_SCHEMA, "loaded_at": "timestamp_ntz"}

WORKBOOK_FILE_SCHEMA = {
    "file_name": "string",
    "received_at": "timestamp_ntz",
    "content": "binary",
}
CSV_FILE_SCHEMA = {**WORKBOOK_FILE_SCHEMA, "content": "string"}

CUSTOMER_SCORE_SCHEMA = {
    "customer_id": "string",
    "segment": "smallint",
    "churn_probability": "double",
    "scored_at": "timestamp_ntz",
}
PREDICTION_SCHEMA = {
    "prediction_id": "bigint",
    "model_id": "bigint",
    "customer_id": "string",
    "scored_at": "timestamp_ntz",
    "churn_probability": "double",
    "churn": "int",
}
REGISTERED_MODEL_SCHEMA = {
    "model_id": "bigint",
    "family": "string",
    "threshold": "double",
    "features": "array<string>",
    "settings": "struct<n_estimators:int,max_depth:int,learning_rate:double>",
}
CENTROID_SCHEMA = {
    "center_id": "bigint",
    "k": "int",
    "segment": "smallint",
    "z_recency": "double",
    "z_frequency": "double",
    "z_monetary": "double",
}
REPLY_SCHEMA = {
    "reply_id": "bigint",
    "scope": "string",
    "received_at": "timestamp_ntz",
    "reply": "string",
}

INPUT_SCHEMAS = {
    "invoice_lines": LANDED_LINE_SCHEMA,
    "workbook_files": WORKBOOK_FILE_SCHEMA,
    "csv_exports": CSV_FILE_SCHEMA,
    "customer_scores": CUSTOMER_SCORE_SCHEMA,
    "prediction_log": PREDICTION_SCHEMA,
    "churn_models": REGISTERED_MODEL_SCHEMA,
    "start_centers": CENTROID_SCHEMA,
    "insight_replies": REPLY_SCHEMA,
}

CUSTOMER_RFM_SCHEMA = {
    "customer_id": "string",
    "recency": "bigint",
    "frequency": "bigint",
    "monetary": MONEY_TYPE,
    "first_purchase": "timestamp_ntz",
    "last_purchase": "timestamp_ntz",
    "n_products": "bigint",
    "avg_basket": "double",
    "country": "string",
}
CUSTOMER_FEATURES_SCHEMA = {
    **CUSTOMER_RFM_SCHEMA,
    "churn": "int",
    "avg_days_between_purchases": "double",
    "favorite_month": "int",
    "r_score": "int",
    "f_score": "int",
    "m_score": "int",
    "rfm_score": "int",
}
SEGMENTED_CUSTOMER_SCHEMA = {
    **CUSTOMER_FEATURES_SCHEMA,
    "segment": "int",
    "label": "string",
}
SCORED_CUSTOMER_SCHEMA = {
    **SEGMENTED_CUSTOMER_SCHEMA,
    "churn_probability": "double",
    "churn_predicted": "int",
}

WAREHOUSE_TRANSACTION_SCHEMA = {
    "invoice": "varchar(20)",
    "stock_code": "varchar(20)",
    "description": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "price": "decimal(10,2)",
    "customer_id": "varchar(20)",
    "country": "varchar(50)",
    "revenue": "decimal(10,2)",
}
WAREHOUSE_CUSTOMER_SCHEMA = {
    "customer_id": "varchar(20)",
    "recency": "int",
    "frequency": "int",
    "monetary": "decimal(12,2)",
    "r_score": "smallint",
    "f_score": "smallint",
    "m_score": "smallint",
    "rfm_score": "smallint",
    "segment": "smallint",
    "label": "varchar(30)",
    "churn": "smallint",
    "churn_probability": "decimal(5,4)",
    "churn_predicted": "smallint",
    "avg_days_between_purchases": "decimal(8,2)",
    "country": "varchar(50)",
    "last_purchase": "timestamp_ntz",
    "first_purchase": "timestamp_ntz",
}

INSIGHT_DOCUMENT_SCHEMA = {
    "executive_summary": "string",
    "segment_insights": "array<struct<segment:string,insight:string,action:string>>",
    "top_recommendations": "array<string>",
    "churn_alert": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
