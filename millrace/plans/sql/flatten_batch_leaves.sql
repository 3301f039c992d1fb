WITH e AS (SELECT unnest(items) AS i FROM meter_batches),
m1 AS (SELECT i, i.metrics.meters[1] AS m FROM e)
SELECT i.uuid AS uuid,
       i."timestamp" AS "timestamp",
       i.tags.base_code AS base_code,
       i.tags.plant_code AS plant_code,
       i.tags.shop_code AS shop_code,
       i.tags.product_code AS product_code,
       i.tags.proline_code AS proline_code,
       i.tags.op_code AS op_code,
       i.tags.parallelop_code AS parallelop_code,
       i.tags.optype_code AS optype_code,
       i.tags.station_code AS station_code,
       i.tags.substation_code AS substation_code,
       i.tags.workcr_code AS workcr_code,
       i.tags.device_code AS device_code,
       i.tags.device_eam_code AS device_eam_code,
       i.tags.machinetype_code AS machinetype_code,
       i.tags.oem_code AS oem_code,
       i.tags.spare_code AS spare_code,
       i.metrics.status.machinestatus AS machinestatus,
       i.metrics.status.userstatus AS userstatus,
       i.metrics.production AS production,
       m."meterId" AS "meterId",
       m."energy"."activeEnergy" AS "activeEnergy",
       m."energy"."apparentEnergy" AS "apparentEnergy",
       m."current"."currentL1" AS "currentL1",
       m."current"."currentL2" AS "currentL2",
       m."current"."currentL3" AS "currentL3",
       m."voltage"."voltageL1L2" AS "voltageL1L2",
       m."voltage"."voltageL2L3" AS "voltageL2L3",
       m."voltage"."voltageL3L1" AS "voltageL3L1",
       m."totalPower"."totalActivePower" AS "totalActivePower",
       m."totalPower"."totalReactivePower" AS "totalReactivePower",
       m."totalPower"."totalApparentPower" AS "totalApparentPower",
       m."powerFactor"."powerFactorL1" AS "powerFactorL1",
       m."powerFactor"."powerFactorL2" AS "powerFactorL2",
       m."powerFactor"."powerFactorL3" AS "powerFactorL3",
       m."powerFactor"."powerFactorTotal" AS "powerFactorTotal",
       m."unbalance"."unbalanceVoltage" AS "unbalanceVoltage",
       m."unbalance"."unbalanceCurrent" AS "unbalanceCurrent",
       m."others"."air" AS "air",
       m."others"."water" AS "water"
FROM m1
